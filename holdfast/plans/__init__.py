"""Jobs: one batch day, a replay of many days, and the reports built on them."""
