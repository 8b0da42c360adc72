"""Column-level helpers: seeded hashing, gap-free numbering and scalar cleaning."""
