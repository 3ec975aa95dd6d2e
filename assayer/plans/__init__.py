"""The retail lakehouse expressed with the library: Bronze, Silver, Gold and checks."""
