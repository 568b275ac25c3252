"""Jobs that analyze and validate customer order form submissions."""
