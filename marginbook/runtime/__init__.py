"""What every job needs from its environment: the session, the file system and scratch space."""
