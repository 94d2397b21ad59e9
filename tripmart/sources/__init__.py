"""Reading landed feeds: tables and declared schemas, period selection, tolerant file loading,
and folders for written tables."""
