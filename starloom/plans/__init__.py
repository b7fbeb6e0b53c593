"""Load plans: the steps that write to the warehouse and their execution order."""
