"""Generic DataFrame operators that are independent of the CRM and robust to key skew."""
