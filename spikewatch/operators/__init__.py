"""``DataFrame -> DataFrame`` building blocks; none collects data to the driver."""
