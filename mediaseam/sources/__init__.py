"""Reading and writing the collector's stores and the published catalog."""
