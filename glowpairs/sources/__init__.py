"""Sources and sinks: raw feeds, split folders and the preview file."""
