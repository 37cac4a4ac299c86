"""Multi-step jobs: the full refresh, analysis suites and user-supplied SQL files."""
