"""Models trained on booking data. Most are aggregate tables, built and applied with joins."""
