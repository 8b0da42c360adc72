import os
import tempfile

import pytest

from betlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="betlake-test-")
    session = build_session("local[*]", app="betlake-tests", shuffle_partitions=8, extra={
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "betlake.output.dir": os.path.join(scratch, "out"),
    })
    yield session
    session.stop()
