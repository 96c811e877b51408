"""DataFrame operators: current feed versions and the reports built on them."""
