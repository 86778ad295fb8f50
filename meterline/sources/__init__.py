"""Reading and writing: landed responses, the stored reading tables, JDBC."""
