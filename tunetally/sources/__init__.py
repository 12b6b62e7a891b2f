"""Sources and sinks: incoming CSV files, stored tables and key-value stores."""
