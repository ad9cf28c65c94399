"""Jobs that modify a warehouse. Each validates before writing and can be rerun after an interruption."""
