"""Business reports, written as CSV for end users and as JSON for the dashboard."""
