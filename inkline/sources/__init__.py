"""Readers of the raw tables, the gateway log parser, topic record mapping and synthetic topics."""
