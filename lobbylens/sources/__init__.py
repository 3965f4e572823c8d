"""Sources: landing scans, archive expansion, XML, JSON and HTML readers."""
