"""Jobs that read the landed tables from a data folder and run one operator end to end."""
