"""Jobs that read and write the stored tables of a workspace."""
