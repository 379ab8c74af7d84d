"""DataFrame-to-DataFrame operators. None of them starts a session, writes or collects a table."""
