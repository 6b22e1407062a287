"""End-to-end jobs: tier loads, trend reports and the catalog of ready-to-run jobs."""
