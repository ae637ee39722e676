"""Column-level building blocks: casts, hashed keys, money arithmetic and UTC time."""
