"""Writers: snapshot tables, interval folders, delimited and rolling files, record formats."""
