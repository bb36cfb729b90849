"""Generic DataFrame operators that are independent of the resale schema and stay exact under key skew."""
