"""Sources and sinks: tables, archives, JSON files, reports, stores and exports."""
