SELECT * FROM retention_by_cohort
