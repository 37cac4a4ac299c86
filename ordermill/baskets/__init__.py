"""Market basket analysis. A basket is the set of distinct products purchased under one order id."""
