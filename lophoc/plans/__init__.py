"""Multi-step jobs: a billing round, a gradebook round, a validated load and cascading deletes."""
