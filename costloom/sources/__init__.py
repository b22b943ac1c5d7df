"""Reading the metering tables and storing results."""
