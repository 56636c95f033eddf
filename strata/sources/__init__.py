"""Sources: stored tables, fetched feed pages, the web feed and snapshot versions."""
