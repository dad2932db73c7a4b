"""Jobs that process uploaded CSV statements through the Bronze, Silver and Gold layers."""
