"""Table scans, declared schemas, materialisation, appends and change-feed streams."""
