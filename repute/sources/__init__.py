"""Reading stored tables and raw fetched files; writing published tables."""
