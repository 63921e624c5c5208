SELECT * FROM shared_directory
