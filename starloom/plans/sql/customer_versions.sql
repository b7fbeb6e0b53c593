SELECT * FROM address_versions
