"""Column expressions shared by every feed: strict JSON access, times, ids and text helpers."""
