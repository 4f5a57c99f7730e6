-- Every instance_of claim with each class that its value is under.
SELECT entity, obj, is_best, ancestor
FROM stated_claims JOIN class_ancestors ON obj = class_id
WHERE prop = 'instance_of'
