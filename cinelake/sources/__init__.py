"""Readers for the two landed inputs: title-dump lines and release-feed pages."""
