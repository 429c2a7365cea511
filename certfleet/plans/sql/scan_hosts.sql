-- The listed addresses.
SELECT hostname, port FROM host_list
