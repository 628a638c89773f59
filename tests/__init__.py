"""Test suite mirroring the package layout. All names, addresses and phone numbers are synthetic."""
