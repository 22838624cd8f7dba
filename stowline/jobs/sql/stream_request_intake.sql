-- How far each required argument lies above its minimum; null if it is missing.
WITH calls AS (
  SELECT DISTINCT seq, kind,
         [file_id - 1, length(file_type), file_size] AS of_file,
         [disk_id - 1, length(company), speed - 1, free_space, unit_cost - 1] AS of_disk,
         CASE WHEN kind = 'add_file' THEN of_file
              WHEN kind = 'add_disk' THEN of_disk
              WHEN kind = 'add_disk_and_file' THEN of_file || of_disk
              WHEN kind = 'add_ram' THEN [ram_id - 1, length(company), ram_size - 1]
              WHEN kind = 'place_file' THEN [0 * file_id, 0 * disk_id]
              WHEN kind = 'attach_ram' THEN [0 * ram_id, 0 * disk_id]
              WHEN kind IN ('delete_file', 'delete_disk', 'delete_ram', 'unplace_file', 'detach_ram') THEN []
         END AS margins
  FROM change_requests),
decided AS (
  SELECT *, CASE WHEN margins IS NULL THEN 'unknown_kind'
                 WHEN list_count(margins) < len(margins) THEN 'missing'
                 WHEN list_min(margins) < 0 THEN 'range' END AS reason
  FROM calls)
SELECT seq, kind, if(reason IS NULL, 'accepted', 'quarantine') AS route, reason FROM decided
