SELECT feed, msg_partition, msg_offset, record_no, msg_time, name, type, country
FROM records
