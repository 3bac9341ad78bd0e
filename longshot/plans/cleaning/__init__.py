"""Jobs that clean the raw tables and publish the results."""
