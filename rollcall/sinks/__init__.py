"""Writers: whole-table and per-partition overwrites, JSON mirrors and Arrow IPC exports."""
