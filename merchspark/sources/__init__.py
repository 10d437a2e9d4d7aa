"""Reading retail tables and uploaded files, and writing reports and table states."""
