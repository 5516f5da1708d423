"""Scheduled and manually triggered workspace jobs: setup, pipeline runs, maintenance and publishing."""
