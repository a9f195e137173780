"""Device telemetry: lateness, windows, delivery audits, machine protocols and car speeds."""
