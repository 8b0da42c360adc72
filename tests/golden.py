"""A small invented feed and account list whose normalization is worked out by hand."""

from __future__ import annotations

FEED_SCHEMA = ("feed_line bigint, sports_id int, event_id bigint, settled_date string, full_description string, "
               "scheduled_off string, event string, dt_actual_off string, selection_id bigint, selection string, "
               "odds double, number_bets int, volume_matched double, latest_taken string, first_taken string, "
               "win_flag int, in_play string")

ACCOUNT_SCHEMA = ("id bigint, name string, address string, date string, phone string, email string, excluded boolean, "
                  "approved boolean, balance double, countryId string")


def _line(seq, sport, market, desc, off, settled, name, sel, sel_name, odds, n, vol, win, state):
    return (seq, sport, market, settled, desc, off, name, None, sel, sel_name, odds, n, vol, None, None, win, state)


# Made-up feed lines for the tests (teams, times and amounts are invented).
FEED = [
    _line(1, 2, 30, "Open/A v B", "01-09-2014 15:00", "01-09-2014 17:00:05", "Match Odds", 1, "A", 1.5, 1, 10.0, 1, "PE"),
    _line(2, 2, 30, "Open/A v B", "01-09-2014 15:00", "01-09-2014 17:00:05", "Match Odds", 2, "B", 3.0, 1, 8.0, 1, "PE"),
    _line(3, 1, 10, "Portuguese Soccer/Sp Lisbon v Braga", "02-09-2014 20:00", "02-09-2014 21:50:00", "Match Odds", 1,
          "Sp Lisbon", 2.0, 2, 100.0, 1, "PE"),
    _line(4, 1, 10, "Portuguese Soccer/Sp Lisbon v Braga", "02-09-2014 20:00", "02-09-2014 21:50:00", "Match Odds", 1,
          "Sp Lisbon", 2.0, 2, 100.0, 1, "IP"),
    _line(5, 1, 10, "Portuguese Soccer/Sp Lisbon v Braga", "02-09-2014 20:00", "02-09-2014 21:50:00", "Match Odds", 2,
          "Braga", 4.0, 0, 0.0, 0, "PE"),
    _line(6, 1, 11, "Portuguese Soccer/Sp Lisbon v Braga", "02-09-2014 19:45", "02-09-2014 22:00:00", "Half Time", 1,
          "Sp Lisbon", 2.5, 3, 10.0, 0, "IP"),
    _line(7, 1, 11, "Portuguese Soccer/Sp Lisbon v Braga", "02-09-2014 19:45", "02-09-2014 22:00:00", "Half Time", 2,
          "Braga", 5.0, 1, 4.0, 0, "IP"),
    _line(8, 1, 20, "Friendly/Sp Lisbon v Lyon", "03-09-2014 12:30", "03-09-2014 14:20:00", "Winner", 1, None, 1.8, 1,
          6.0, 1, "PE"),
    _line(9, 7522, 40, "Cup/X v Y", "04-09-2014 00:00", None, "Moneyline", 7, "X", 1.9, 1, 2.0, 1, "PE"),
    _line(10, 7522, 41, "Open/A v B", "01-09-2014 14:00", "01-09-2014 16:00:00", "Moneyline", 7, "X", 1.9, 1, 2.0, 1,
          "PE"),
    _line(11, 7, 50, "Racing/1m Hcap", "05-09-2014 13:00", "05-09-2014 13:05:00", "To Win", 9, "Z", 6.0, 1, 2.0, 1,
          "PE"),
    _line(12, 1, 20, "Friendly/Sp Lisbon v Lyon", "03-09-2014 12:30", "03-09-2014 14:20:00", "Outright", 1,
          "Sp Lisbon", 1.9, 1, 6.0, 0, "PE"),
]


def _account(i, excluded, approved):
    # Made-up account for the tests.
    return (i, f"User {i}", f"Street {i}", "1980-01-01", "000", f"u{i}@example.test", excluded, approved, 10.0, "PT")


# Accounts 1, 2 and 5 may bet; 3 is self-excluded and 4 is not approved.
ACCOUNTS = [_account(1, False, True), _account(2, False, True), _account(3, True, True), _account(4, False, False),
            _account(5, False, True)]

STAGED_ORDER = [3, 4, 5, 6, 7, 8, 12, 1, 2, 10]

EVENTS = {
    1: ("Friendly/Sp Lisbon v Lyon", "2014-09-03 12:30:00", "2014-09-03 14:20:00", "soccer"),
    2: ("Open/A v B", "2014-09-01 14:00:00", "2014-09-01 17:00:05", "basket"),
    3: ("Portuguese Soccer/Sporting Clube de Portugal v Braga", "2014-09-02 19:45:00", "2014-09-02 22:00:00", "soccer"),
}

MARKETS = {(10, 3): "Match Odds", (11, 3): "Half Time", (20, 1): "WinnerOutright", (30, 2): "Match Odds",
           (41, 2): "Moneyline"}

# (market, contract) → (name, winner)
CONTRACTS = {
    (10, 1): ("Sporting Clube de Portugal", 1), (10, 2): ("Braga", 0),
    (11, 1): ("Sporting Clube de Portugal", 0), (11, 2): ("Braga", 1),
    (20, 1): ("Sp Lisbon", 1),
    (30, 1): ("A", 0), (30, 2): ("B", 1),
    (41, 7): ("X", 1),
}

# trade id → (market, contract, odd, value, back account, lay account)
TRADES = {
    1: (10, 1, 2.0, 50.0, 1, 2), 2: (10, 1, 2.0, 50.0, 1, 5),
    3: (11, 1, 2.5, 10 / 3, 1, 2), 4: (11, 1, 2.5, 10 / 3, 2, 5), 5: (11, 1, 2.5, 10 / 3, 1, 5),
    6: (11, 2, 5.0, 4.0, 5, 2), 7: (20, 1, 1.8, 6.0, 1, 2), 8: (20, 1, 1.9, 6.0, 2, 1),
    9: (30, 1, 1.5, 10.0, 5, 2), 10: (30, 2, 3.0, 8.0, 2, 5), 11: (41, 7, 1.9, 2.0, 5, 2),
}
