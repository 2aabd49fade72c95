"""Sources and sinks: the input tables, drop files, snapshot versions, pages and the run ledger."""
