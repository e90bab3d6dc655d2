"""Sources for snapshots, change logs and topics."""
