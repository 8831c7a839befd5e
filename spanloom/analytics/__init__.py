"""Reports over typed spans and published traces."""
