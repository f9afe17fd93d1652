"""Sources and sinks: table readers, the raw zone and the month-partitioned store."""
