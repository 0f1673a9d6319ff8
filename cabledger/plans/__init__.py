"""Jobs that build and maintain the data layers: raw archive, fact table and reports."""
