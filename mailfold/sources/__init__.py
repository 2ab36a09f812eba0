"""Readers and writers: stored tables, raw messages, bot logs, store documents."""
