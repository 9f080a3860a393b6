"""Readers and writers for mailboxes, message files, delimited files and stored tables."""
