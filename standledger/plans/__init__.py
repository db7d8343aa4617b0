"""Jobs that read a run and write tables: compile, merge, convert, publish and export."""
