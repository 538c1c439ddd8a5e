"""Jobs that write data: syncs and subsequent maintenance of staging and lake tables."""
