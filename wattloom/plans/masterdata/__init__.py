"""Master data: the turbine register, balance responsibility and the telemetry tag master."""
