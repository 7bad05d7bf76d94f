"""Plans over whole tables: the warehouse and its loads, the reports, the jobs."""
