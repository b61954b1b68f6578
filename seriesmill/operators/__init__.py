"""DataFrame-to-DataFrame operators over long-format tables with one row per series and time step."""
