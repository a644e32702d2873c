"""Readers and writers: typed feed tables, JSON Lines files and the landing hand-off."""
