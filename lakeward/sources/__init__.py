"""Sources and sinks: raw tables in, governed tables out."""
