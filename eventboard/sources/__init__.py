"""Readers and writers: message logs, lookup tables, changelogs and databases."""
