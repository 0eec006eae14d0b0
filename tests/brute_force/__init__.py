"""Pure-Python reference implementation. Processes one row and batch at a time and shares no code with the library."""
