"""The four standard analysis suites: aggregations, trends and rankings, cohorts, and segmentation."""
