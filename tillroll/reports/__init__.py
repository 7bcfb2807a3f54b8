"""DataFrame transformations for the two daily KPI tables and the reports built on them."""
