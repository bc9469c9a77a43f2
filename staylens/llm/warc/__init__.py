"""Write pages to WARC archives (ISO 28500) and read archives in parallel by byte range."""
